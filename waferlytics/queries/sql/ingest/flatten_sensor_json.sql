WITH answers AS (
    SELECT node_id, CASE WHEN json_valid(response_json) THEN from_json(
        response_json,
        '[{"label": "VARCHAR", "isHSM": "BOOLEAN",
            "member": [{"text": "VARCHAR", "isHSM": "BOOLEAN"}]}]'
    ) END AS entries
    FROM sensor_responses
), numbered AS (
    SELECT node_id, generate_subscripts(entries, 1) - 1 AS group_no, unnest(entries) AS entry
    FROM answers
)
SELECT node_id, group_no::INT AS group_no, coalesce(entry.label, '') AS label,
    entry.isHSM AS group_is_hsm,
    coalesce(list_transform(entry.member, lambda m: m.text), []) AS sensors,
    coalesce(list_transform(entry.member, lambda m: m.isHSM), []) AS sensor_is_hsm
FROM numbered
