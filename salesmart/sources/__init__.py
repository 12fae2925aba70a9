"""Data sources and storage: table schemas, the warehouse and feed readers."""
