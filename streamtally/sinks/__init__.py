"""Writers: counter stores, cell stores, snapshots, console, JDBC and topics."""
