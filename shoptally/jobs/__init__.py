"""Store maintenance jobs. Each can be safely rerun after an interruption."""
