SELECT product_id, category.name AS category_name, category.translated_name, dimensions.weight_g, photos,
    len(list_distinct(json_keys(specifications)))::INTEGER AS specification_keys,
    (category.name IS NULL)::INTEGER + (dimensions.weight_g IS NULL)::INTEGER
        + (dimensions.length_cm IS NULL)::INTEGER + (dimensions.height_cm IS NULL)::INTEGER
        + (dimensions.width_cm IS NULL)::INTEGER AS null_fields
FROM {{build_product_catalog}}
