"""Tests for the library. All comments, requests and verdicts in these tests are synthetic."""
