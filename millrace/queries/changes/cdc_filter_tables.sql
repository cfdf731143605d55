SELECT DISTINCT source_db, source_table, log_file, log_pos, log_row, op, id,
       old_name, old_email, new_name, new_email
FROM change_log
WHERE source_db IN ('mydb', 'billing')
  AND source_db || '.' || source_table
      IN ('mydb.users', 'mydb.users_archive', 'billing.contacts', 'staging.users')
