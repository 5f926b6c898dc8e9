"""Sales: the star of sales, customers, products and customer regions; the flat sales sheet; the load log."""
