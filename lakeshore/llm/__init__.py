"""Operators for preparing language-model training data: secret and personal
data scans, fingerprints, near-duplicate joins, quality resampling, tokenising,
packing, chat formatting and web-archive derivatives."""
