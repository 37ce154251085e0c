-- The column or lambda argument raw_name, cleaned.
rtrim(regexp_replace(
    translate(
        replace(lower(regexp_replace(raw_name, '([a-z0-9])([A-Z])', '\1_\2', 'g')), '@', '_set'),
        ' -.()[]', '_______'
    ),
    '_+', '_', 'g'
), '_')
