
  SELECT entry_id, account_key, amount, last_updated
  FROM ledger_entries
  WHERE status = 'posted'

