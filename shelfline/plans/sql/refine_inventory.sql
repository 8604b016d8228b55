SELECT * EXCLUDE (arrived_at, recency) FROM typed_inventory
