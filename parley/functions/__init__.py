"""Column expressions shared by the operators: send-time repair, roles, payload parsing."""
