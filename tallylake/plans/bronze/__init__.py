"""Bronze layer: the append-only log of decoded CDC records, plus quarantine, snapshots and compaction."""
