"""Tests for the corpus operators. All generated texts, URLs and labels are synthetic."""
