SELECT file_name, split_part(file_name, '/', 1) AS feed, count(line_no) AS records,
       count(line_no) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'bad_header') AS bad_header,
       count(*) FILTER (reason = 'bad_shape') AS bad_shape,
       count(*) FILTER (reason = 'bad_number') AS bad_number
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN {{export_records}} USING (file_name)
GROUP BY file_name
