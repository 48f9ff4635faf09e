SELECT i.product_id, p.product_name, p.category_id, p.price, p.cost,
       i.initial_stock, i.lead_time_days
FROM inventory_data i JOIN products p USING (product_id)
