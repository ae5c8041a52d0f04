"""Models and lexicons trained on posts."""
