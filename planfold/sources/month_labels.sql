-- Every spelling of every month of the century, in lower case.
-- uses: month_names
SELECT DISTINCT (y * 100 + month_no)::INT AS yyyymm,
       unnest([
           printf('%d%02d', y, month_no), printf('%d.%d%02d', y // 10, y % 10, month_no),
           printf('%d-%s', y, month_name), printf('%s %02d', month_name, y % 100),
           printf('%s./%02d', month_name, y % 100)
       ]) AS spelling
FROM (SELECT *, unnest(range(2000, 2100)) AS y FROM month_names)
