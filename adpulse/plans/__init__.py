"""Ready-to-run jobs: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one parquet table per name (envelopes,
offset_ledger, archive_lines, exposure_daily, click_daily, id_links).
"""
