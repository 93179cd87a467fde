"""DataFrame -> DataFrame operators over topic records, archive lines and ledgers."""
