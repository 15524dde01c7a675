SELECT DISTINCT total::DECIMAL(28, 2) AS total FROM category_spend
