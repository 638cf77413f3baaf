"""PII detection and redaction with weak supervision, using only built-in Spark expressions.

``kinds`` defines the PII kinds and their labelers. ``candidates`` extracts candidate spans and collects labeler votes.
``model`` estimates labeler reliability from the full unlabelled corpus. ``detect`` applies the fitted model.
"""
