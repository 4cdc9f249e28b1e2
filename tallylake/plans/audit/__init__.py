"""CDC pipeline audits: message delivery checks and source-to-lake reconciliation."""
