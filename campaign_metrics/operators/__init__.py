"""DataFrame-to-DataFrame building blocks and reports.

Every function here takes DataFrames and returns a lazy DataFrame; none of
them collects data to the driver. Inputs are the cleaned tables produced by
:mod:`campaign_metrics.operators.cleaning` unless a docstring says otherwise.
"""
