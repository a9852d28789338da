"""Text preprocessing for language model training.

site_templates    main content extraction from web pages
quality           quality filters with statistically guaranteed thresholds
licenses          licence notice detection
decontamination   benchmark contamination detection
quotations        conversation threading and quote removal
personal_data     PII detection and redaction
repeated_lines    line and paragraph deduplication
mixing            sampling sources to target weights
near_duplicates   near-duplicate document clustering
languages         language identification with per-language shares
queries           entry points that run each of these on a directory of Parquet tables

Operators read only the columns they name, so other columns never collide with their own.
"""
