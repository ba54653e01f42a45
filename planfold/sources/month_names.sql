-- The month abbreviations of the three languages, in lower case.
SELECT month_no, unnest(names) AS month_name
FROM (VALUES
    (1, ['jan', 'ene']), (2, ['feb', 'fev']), (3, ['mar']), (4, ['apr', 'abr']),
    (5, ['may', 'mai']), (6, ['jun']), (7, ['jul']), (8, ['aug', 'ago']), (9, ['sep', 'set']),
    (10, ['oct', 'out']), (11, ['nov']), (12, ['dec', 'dez', 'dic'])
) months(month_no, names)
