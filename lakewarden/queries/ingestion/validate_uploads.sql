WITH {uploaded_files}
SELECT object_key, table_name,
       CASE WHEN content = '' THEN 'empty'
            WHEN table_name IS NULL THEN 'stray'
            WHEN NOT conforms THEN 'bad_header'
            WHEN len(files.data_lines) = 0 THEN 'header_only'
            ELSE 'ok' END AS status,
       CASE WHEN conforms THEN len(files.data_lines) END AS data_lines,
       CASE WHEN conforms THEN len([f FOR f IN files.data_lines IF len(f) <> len(header)]) END
           AS ragged_lines
FROM files
