"""Table schemas, readers, sale-time parsing, working folders and exports."""
