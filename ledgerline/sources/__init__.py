"""Reading and writing the lakehouse's tables: raw layers, landing feeds, published tables, JDBC."""
