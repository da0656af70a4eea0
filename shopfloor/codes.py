"""Reference codes and limits shared by the plant's source systems."""

# Allowed values for categorical columns.
MACHINE_TYPES = (
    "MCH-LATHE",
    "MCH-MILL",
    "MCH-GRIND",
    "MCH-PRESS",
    "MCH-CMM",
    "MCH-CONV",
    "MCH-ASSY",
)
ROLES = ("OPR-MCH", "OPR-SET", "QA-TECH", "MNT-TECH", "MNT-PLNR")
DEPARTMENTS = ("DEPT-OPS", "DEPT-QA", "DEPT-MNT", "DEPT-ENG")
SKILL_LEVELS = ("Junior", "Senior", "Expert")
ORDER_STATUSES = ("Pending", "In Progress", "Complete", "Cancelled")
EVENT_TYPES = ("Planned", "Unplanned", "Emergency")
INSPECTION_TYPES = ("FIRST-ARTICLE", "IN-PROCESS", "FINAL", "FUNCTIONAL")
INSPECTION_RESULTS = ("P", "F")
DEFECT_CATEGORIES = ("Dimensional", "Surface", "Structural", "Functional", "Other")
SEVERITIES = ("Critical", "Major", "Minor")
PART_CATEGORIES = (
    "Bearings",
    "Seals",
    "Filters",
    "Belts",
    "Electronics",
    "Hydraulics",
    "Tooling",
    "Other",
)
MOVEMENT_TYPES = ("GOODS_ISSUE", "GOODS_RECEIPT", "STOCK_TRANSFER", "RETURN")
SENSOR_TYPES = (
    "temperature",
    "vibration",
    "rpm",
    "pressure",
    "power",
    "cutting_force",
    "coolant_flow",
)
SENSOR_UNITS = ("C", "mm/s", "RPM", "PSI", "kWh", "N", "L/min")

# Defaults for missing codes.
UNKNOWN_REASON = "UNKNOWN"
OTHER_DEFECT = "DFT-OTHER"
OTHER_FAILURE = "FC-OTHER"
AUTOMATED_OPERATOR = "EMP-ROBOT"

# Shift start hours in UTC. All shifts last eight hours and run Monday to Saturday.
SHIFT_START_HOURS = {"SHIFT-A": 6, "SHIFT-B": 14, "SHIFT-C": 22}
SHIFT_HOURS = 8
PLANNED_SHIFT_HOURS = 7.5

# Sentinel values reported by a faulty sensor.
SENSOR_FAULT_VALUES = (-999, 9999)

# Normal operating range and instrument measurement range per sensor type. Bounds are inclusive.
NORMAL_RANGES = {
    "temperature": (20, 65),
    "vibration": (0.5, 4.5),
    "rpm": (200, 8000),
    "pressure": (1500, 3000),
    "power": (2, 85),
    "cutting_force": (200, 2500),
    "coolant_flow": (8, 40),
}
INSTRUMENT_RANGES = {
    "temperature": (5, 95),
    "vibration": (0, 12),
    "rpm": (0, 9500),
    "pressure": (500, 3800),
    "power": (0, 120),
    "cutting_force": (0, 3500),
    "coolant_flow": (0, 60),
}
