SELECT merged.*,
    CASE WHEN target.record IS NULL THEN 'INSERTED'
        WHEN merged IS DISTINCT FROM target.record THEN 'UPDATED'
        ELSE 'UNCHANGED' END AS merge_action
FROM @after_landing(refine_stores) merged
LEFT JOIN (SELECT store_id, s AS record FROM refine_stores s) target
    ON merged.store_id IS NOT DISTINCT FROM target.store_id
