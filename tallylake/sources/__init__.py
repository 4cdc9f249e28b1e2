"""Data sources: table extracts, JDBC connections and the message broker."""
