"""Resource-usage accounting on Spark: usage, allocation, headroom, active users and
core-hours of cloud, storage and HPC services, attributed to faculties."""
