SELECT merged.*,
    CASE WHEN target.delivery_id IS NULL THEN 'INSERTED'
        WHEN merged IS DISTINCT FROM target THEN 'UPDATED' ELSE 'UNCHANGED' END AS merge_action
FROM @after_landing(delivery_fact) merged
LEFT JOIN delivery_fact target ON merged.delivery_id = target.delivery_id
