"""DataFrame operators of the registry: cleaning, search, dossiers, audits and statistics."""
