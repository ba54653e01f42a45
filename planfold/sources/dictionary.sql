-- All spelling dictionaries as one map from 'vocabulary/dimension/spelling' to the canonical form.
SELECT map_from_entries(list((concat_ws('/', vocabulary, dim_name, raw_value), canonical)))
    AS canonical
FROM dim_aliases
