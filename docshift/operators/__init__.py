"""DataFrame -> DataFrame operators: mapping, encoding, merges, validation, ledger and log reports."""
