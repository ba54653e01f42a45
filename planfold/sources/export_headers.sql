-- Every distinct export with its lines and header, and whether it is the current one.
SELECT export_id, territory_id, feed,
       coalesce(body, '') <> '' AND row_number() OVER (
           PARTITION BY territory_id, feed
           ORDER BY coalesce(body, '') <> '' DESC, exported_at DESC, export_id DESC
       ) = 1 AS is_current,
       string_split(replace(coalesce(body, ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines,
       if(feed = 'versions', 2, 1) AS header_line,
       string_split(coalesce(lines[header_line], ''), chr(9)) AS header,
       [
           name FOR name IN header
           IF if(feed = 'actual_pivot', name SIMILAR TO '\d{3}\.\d{3}', name SIMILAR TO '\d{6}')
       ] AS month_headers
FROM (SELECT DISTINCT * FROM export_files)
