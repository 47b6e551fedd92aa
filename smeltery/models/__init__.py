"""Machine learning models built on warehouse data. Each is trained on an earlier period and scored on a later one."""
