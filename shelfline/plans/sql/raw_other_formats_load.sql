SELECT unnest(['json', 'orc', 'parquet']) AS file_format, * EXCLUDE (max_length) FROM column_figures
