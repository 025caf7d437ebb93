SELECT DISTINCT parcelid, transaction_date AS last_sale_date FROM @latest_per_key
