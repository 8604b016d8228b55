SELECT this.*, earlier.month_rank AS previous_rank
FROM monthly_supplier_ranks this
LEFT JOIN monthly_supplier_ranks earlier ON earlier.supplier_id = this.supplier_id
    AND earlier.delivery_month + INTERVAL 1 MONTH = this.delivery_month
