-- The non-empty lines of each delivered file, without a leading byte-order mark.
SELECT file_path, dataset, delivered_at,
    list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> '')
        AS lines
FROM landing_files
