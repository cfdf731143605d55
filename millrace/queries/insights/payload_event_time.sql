SELECT topic, msg_partition, msg_offset,
       CASE WHEN payload_ts IS NULL THEN 'missing'
            WHEN from_digits IS NOT NULL THEN 'epoch_ms'
            WHEN from_iso IS NOT NULL THEN 'iso'
            ELSE 'invalid' END AS time_format,
       coalesce(from_digits, from_iso, msg_ts) AS event_ts,
       epoch_us(msg_ts) - epoch_us(event_ts) AS lag_micros
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(payload_ts, '\d{13}')
                THEN epoch_ms(try_cast(payload_ts AS BIGINT)) END AS from_digits,
           try_cast(iso.local AS TIMESTAMP) - to_minutes(coalesce(
               try_cast(iso.sign || iso.hours AS INT) * 60
               + try_cast(iso.sign || iso.minutes AS INT), 0)) AS from_iso
    FROM (
        SELECT *, regexp_extract(
                      payload_ts,
                      '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                      || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
                      ['local', 'sign', 'hours', 'minutes']) AS iso
        FROM entity_fields
    )
)
