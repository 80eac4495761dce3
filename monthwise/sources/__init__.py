"""Sources: warehouse tables, the indicator dimension, landed payloads and the
fetch planning (resume dates and request windows)."""
