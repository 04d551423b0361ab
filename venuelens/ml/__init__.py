"""The vote-count model: features, encoding, fits, selection and scoring.

Encoding and regressor are one ``PipelineModel``, fitted on training rows
only and saved and loaded as one artifact.  Only aggregated statistics and
model parameters reach the driver.
"""
