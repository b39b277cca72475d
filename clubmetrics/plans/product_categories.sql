-- Marketing category of every product record by exact match on product_group.
SELECT dim_product_key, product_group, item_group,
       CASE WHEN product_group IN ('Rainwear', 'Insulation', 'Fleece') THEN 'Jackets & Vests'
            WHEN product_group IN ('Footwear') THEN 'Footwear'
            WHEN product_group IN ('Active', 'Knits', 'Wovens', 'Baselayer', 'Socks', 'Clothing Accessories', 'Merino') THEN 'Outdoor Clothing'
            WHEN product_group IN ('Active Accessories', 'Camp & Picnic Accessories', 'Sleeping Bags & Mats', 'Travel Accessories', 'Tents', 'Lighting & Solar Power') THEN 'Activity Specific Gear'
            WHEN product_group IN ('Packs & Bags', 'Pack Accessories') THEN 'Bags'
            ELSE 'Others' END AS mkt_prod_category
FROM dim_product
