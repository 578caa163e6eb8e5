"""Sources: landed archive listings, ZIP members, CSV records, lake files."""
