"""Where data comes from and goes to: tables, landed responses, the remote service."""
