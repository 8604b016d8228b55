SELECT merged.*,
    CASE WHEN target.order_id IS NULL THEN 'INSERTED'
        WHEN merged IS DISTINCT FROM target THEN 'UPDATED' ELSE 'UNCHANGED' END AS merge_action
FROM @after_landing(order_fact) merged
LEFT JOIN order_fact target ON merged.order_id = target.order_id
