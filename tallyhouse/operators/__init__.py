"""Generic DataFrame operators with no business logic.

Each operator returns exact results and keeps tasks small, even under heavy key skew.
"""
