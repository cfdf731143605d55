SELECT * FROM entity_fields WHERE kind = 'address' AND user_id IS NOT NULL
