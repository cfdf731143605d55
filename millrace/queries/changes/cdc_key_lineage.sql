WITH RECURSIVE moves AS (
    SELECT c.log_file, c.log_pos, c.log_row, c.id AS new_id, d.id AS previous_id, c.seq,
           (SELECT max(e.seq) FROM user_changes e
            WHERE e.id = d.id AND e.seq < d.seq AND e.op <> 'u') AS parent
    FROM user_changes c
    JOIN user_changes d
      ON d.log_file = c.log_file AND d.log_pos = c.log_pos AND d.log_row = c.log_row - 1
    WHERE c.op = 'c' AND d.op = 'd'
), traced AS (
    SELECT *, previous_id AS first_id, 1::BIGINT AS hop_count FROM moves
    WHERE parent IS NULL OR parent NOT IN (SELECT seq FROM moves)
    UNION ALL
    SELECT m.*, t.first_id, t.hop_count + 1 FROM moves m JOIN traced t ON t.seq = m.parent
)
SELECT * EXCLUDE (seq, parent) FROM traced
