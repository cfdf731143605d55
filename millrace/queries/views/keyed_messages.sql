SELECT * FROM entity_fields WHERE user_id IS NOT NULL
