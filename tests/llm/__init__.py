"""Tests for the corpus operators. All texts, pages and chats in these tests are synthetic."""
