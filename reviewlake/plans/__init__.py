"""End-to-end plans: from landed responses to the six stored entity tables,
their publication, and the document export."""
