"""Where invoice lines come from and go to: landed CSV exports and the sales table."""
