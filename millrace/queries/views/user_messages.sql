SELECT * FROM entity_fields WHERE kind = 'user' AND user_id IS NOT NULL
