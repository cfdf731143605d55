SELECT topic, msg_partition, msg_offset,
       'DataRecord{fields={'
       || concat_ws(', ', 'entity_type=' || entity_type, 'user_id=' || user_id,
                    'address_id=' || address_id, 'email=' || email, 'name=' || name,
                    'street=' || street, 'city=' || city, 'timestamp=' || payload_ts)
       || '}, sourceType=''kafka'', timestamp=' || (epoch_us(msg_ts) // 1000) || '}' AS printed_line
FROM entity_fields
