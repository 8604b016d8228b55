SELECT feed, ingest_date, file_path, v AS field_values FROM landed_rows
