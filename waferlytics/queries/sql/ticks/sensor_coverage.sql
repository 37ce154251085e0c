WITH delivered AS (
    SELECT batch_hour, tool_chamber, list(DISTINCT sensor) AS got FROM ${tick_entries} GROUP BY ALL
), expected AS (
    SELECT batch_hour, chamber_id AS tool_chamber,
        list_distinct(list_transform(flatten(list(sensor_list)), lambda raw_name: ${clean_name}))
            AS asked
    FROM sensor_manifests
    GROUP BY batch_hour, chamber_id
), compared AS (
    SELECT batch_hour, tool_chamber, asked IS NOT NULL AS has_manifest,
        list_sort(coalesce(asked, [])) AS wanted, list_sort(coalesce(got, [])) AS given
    FROM (SELECT DISTINCT batch_hour, tool_chamber FROM landed_ticks)
    LEFT JOIN delivered USING (batch_hour, tool_chamber)
    LEFT JOIN expected USING (batch_hour, tool_chamber)
)
SELECT batch_hour, tool_chamber, has_manifest,
    list_filter(wanted, lambda s: list_contains(given, s)) AS present,
    list_filter(wanted, lambda s: NOT list_contains(given, s)) AS missing,
    list_filter(given, lambda s: NOT list_contains(wanted, s)) AS unexpected
FROM compared
