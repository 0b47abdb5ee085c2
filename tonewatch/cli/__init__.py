"""Command-line interface. Commands are functions whose parameters after ``spark`` become options."""
