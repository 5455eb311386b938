WITH reachable AS (
    SELECT group_id, groups.name AS group_name, dataset_id, datasets.name AS dataset_name
    FROM service_datasets AS datasets
    LEFT JOIN service_groups AS groups USING (group_id)
    WHERE group_id IS NULL OR groups.name IS NOT NULL
)
SELECT 'table' AS kind, reachable.*, name AS table_name
FROM reachable
JOIN service_tables USING (dataset_id)
UNION ALL
SELECT 'dataset', *, NULL FROM reachable
UNION ALL
SELECT 'group', group_id, name, NULL, NULL, NULL FROM service_groups
