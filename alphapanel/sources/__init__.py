"""Raw feed readers and the written-table store."""
