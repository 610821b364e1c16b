"""Business logic as DataFrame transformations, organized by domain.

Inputs are silver or gold tables unless a docstring says otherwise. Dimensions are joined without
a broadcast hint: Spark broadcasts them when they are below the auto-broadcast threshold, and
otherwise uses a shuffle join and splits skewed partitions.
"""
