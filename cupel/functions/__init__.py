"""Row-level transformations using built-in column expressions. None of them trigger a shuffle."""
