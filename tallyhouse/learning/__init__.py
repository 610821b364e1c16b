"""Models that build on the marts: prediction, root cause analysis, anomaly detection and planning.

Spark aggregates the facts to sufficient statistics, such as counts per lane or per feature
combination, and the models are fitted on those. Predictive models are trained on data before a
cutoff and evaluated on data after it.
"""
