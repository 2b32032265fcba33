"""Distributed operators that produce exact results even with heavily skewed keys."""
