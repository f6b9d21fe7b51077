"""Sequential reference implementation of the stored procedures in plain Python."""

from ridelog.plans.history import CallLog


def key(text):
    return None if text is None else text.rstrip(" ").lower()


def to_fixed_width_id(text):
    return None if text is None else text[:6].ljust(6)


def lap_metrics(sessions):
    laps = [laps for *_, laps in sessions if laps is not None] or [0]
    return min(laps), max(laps), int(sum(laps) / len(laps))


class ReferenceStore:
    """Dictionary-backed model of the store. Each write returns its return code and message."""

    def __init__(self, tables):
        self.classes = dict(tables["classes"])
        self.bikes = dict(tables["bikes"])
        self.riders = {
            rider_id: (name, class_id) for rider_id, name, class_id in tables["riders"]
        }
        self.sessions = {row[:3]: row[3] for row in tables["sessions"]}
        self.next_rider_id = max(self.riders, default=9) + 1

    def rows(self, table_name):
        return {
            "classes": list(self.classes.items()),
            "bikes": list(self.bikes.items()),
            "riders": [(rider_id, *fields) for rider_id, fields in self.riders.items()],
            "sessions": [
                (*session_key, laps) for session_key, laps in self.sessions.items()
            ],
        }[table_name]

    def call(self, table_name, row):
        procedure, handler = {
            "rider_requests": ("SPAddRider", self.add_rider),
            "session_requests": ("SPAddSession", self.add_session),
            "lap_requests": ("SPUpdateSession", self.update_session),
            "rider_removals": ("SPRemoveRider", self.remove_rider),
            "class_removals": ("SPRemoveClass", self.remove_class),
        }[table_name]
        code, error = handler(*row[1:])
        return code, (
            f"{procedure}:OK" if code >= 0 else error and f"{procedure}:Error - {error}"
        )

    @staticmethod
    def _spelling(stored_ids, requested_id):
        return min(
            (
                stored_id
                for stored_id in stored_ids
                if key(stored_id) == key(to_fixed_width_id(requested_id))
            ),
            default=None,
        )

    def _delete_riders(self, rider_ids):
        self.riders = {
            rider_id: row
            for rider_id, row in self.riders.items()
            if rider_id not in rider_ids
        }
        self.sessions = {
            session_key: laps
            for session_key, laps in self.sessions.items()
            if session_key[1] not in rider_ids
        }

    def add_rider(self, name, class_id):
        stored_class_id = self._spelling(self.classes, class_id)
        if name is None:
            return -1, "Name can't be NULL"
        if stored_class_id is None:
            return (
                -2,
                to_fixed_width_id(class_id)
                and f"ClassID [{to_fixed_width_id(class_id)}] does not exists",
            )
        if len(name[:50].rstrip(" ")) <= 4:
            return -100, "Constraint [CHK_Riders_Name] violated"
        self.riders[self.next_rider_id] = (name[:50], stored_class_id)
        self.next_rider_id += 1
        return self.next_rider_id - 1, None

    def add_session(self, rider_id, bike_id, session_date, _sent_at):
        if rider_id is None:
            return -1, "RiderID can't be NULL"
        if bike_id is None:
            return -2, "BikeID can't be NULL"
        if session_date and session_date.isoformat() < "2017-09-02":
            return (
                -3,
                f"SessionDate [{session_date:%b} {session_date.day:2} {session_date.year:04}] is too early",
            )
        if rider_id not in self.riders:
            return -4, f"RiderID [{rider_id}] does not exists"
        stored_bike_id = self._spelling(self.bikes, bike_id)
        if stored_bike_id is None:
            return -5, f"BikeID [{to_fixed_width_id(bike_id)}] does not exists"
        if any(
            booked_date == session_date and key(booked_bike_id) == key(stored_bike_id)
            for booked_date, _, booked_bike_id in self.sessions
        ):
            return -6, "Session already exists"
        if session_date is None:
            return -100, "Constraint [NN_Sessions_SessionDate] violated"
        self.sessions[session_date, rider_id, stored_bike_id] = 10
        return 0, None

    def update_session(self, rider_id, bike_id, session_date, laps, _sent_at):
        required = [
            (-1, "RiderID", rider_id),
            (-2, "BikeID", bike_id),
            (-3, "SessionDate", session_date),
        ]
        for code, name, value in required:
            if value is None:
                return code, f"{name} can't be NULL"
        stored_bike_id = self._spelling(
            (b for t, r, b in self.sessions if r == rider_id and t == session_date),
            bike_id,
        )
        if stored_bike_id is None:
            return -4, "Session doesn't exist"
        current_laps = self.sessions[session_date, rider_id, stored_bike_id]
        if None not in (laps, current_laps) and laps < current_laps:
            return -5, "Input Laps is less than existing"
        if laps is not None and laps < 10:
            return -100, "Constraint [CHK_Sessions_Laps] violated"
        self.sessions[session_date, rider_id, stored_bike_id] = laps
        return 0, None

    def remove_rider(self, rider_id, force):
        if rider_id is None:
            return -1, "RiderID can't be NULL"
        if rider_id not in self.riders:
            return -2, f"RiderID [{rider_id}] does not exists"
        if not force and any(
            session_key[1] == rider_id for session_key in self.sessions
        ):
            if force is None:
                return -100, "Constraint [FK_Sessions_Riders] violated"
            return -3, f"RiderID [{rider_id}] exists in Sessions"
        self._delete_riders({rider_id})
        return 0, None

    def remove_class(self, class_id):
        if class_id is None:
            return -1, "ClassID can't be NULL"
        stored_class_id = self._spelling(self.classes, class_id)
        if stored_class_id is None:
            return -2, "ClassID doesn't exists"
        self._delete_riders(self._members(class_id, None))
        self.classes = {
            c: description
            for c, description in self.classes.items()
            if key(c) != key(stored_class_id)
        }
        return 0, None

    def _members(self, class_id, rider_id):
        return {
            stored_rider_id
            for stored_rider_id, (_, stored_class_id) in self.riders.items()
            if rider_id in (None, stored_rider_id)
            and key(to_fixed_width_id(class_id)) in (None, key(stored_class_id))
        }

    def report(self, report_type, class_id, rider_id):
        """Return a report's status, rider/session/bike/result row counts and lap metrics."""
        rider_ids = self._members(class_id, rider_id)
        is_unfiltered = class_id is None and rider_id is None
        sessions = [
            (*session_key, laps)
            for session_key, laps in self.sessions.items()
            if is_unfiltered or session_key[1] in rider_ids
        ]
        if report_type == "info":
            if class_id is None:
                return (
                    -1,
                    "SPClassInfo:Error - ClassID can't be NULL",
                    0,
                    0,
                    0,
                    *[None] * 4,
                )
            bike_ids = {session[2] for session in sessions} & set(self.bikes)
            return (
                0,
                "SPClassInfo:OK",
                len(rider_ids),
                len(sessions),
                len(bike_ids),
                *[None] * 4,
            )
        format_not_found = "SPClassSummary:Error - {} [{}] does not exists".format
        empty_metrics = (0, 0, None, 0, 0, 0, 0)
        if class_id is not None and self._spelling(self.classes, class_id) is None:
            return (
                -1,
                format_not_found("ClassID", to_fixed_width_id(class_id)),
                *empty_metrics,
            )
        if rider_id is not None and rider_id not in self.riders:
            return -2, format_not_found("RiderID", rider_id), *empty_metrics
        row_count = len(rider_ids) + any(
            session[1] not in rider_ids for session in sessions
        )
        counts = (len(rider_ids), len(sessions), None, row_count)
        return 0, "SPClassSummary:OK", *counts, *lap_metrics(sessions)


def order_calls_by_seq(tables, table_names=CallLog._fields):
    """Return deduplicated calls as (table name, row), sorted by seq and then by table order."""
    calls = [(name, row) for name in table_names for row in set(tables[name])]
    return sorted(calls, key=lambda call: (call[1][0], table_names.index(call[0])))


def order_calls_by_table(tables):
    """Return deduplicated write calls as (table name, row), sorted by table order and then seq."""
    return [
        call for name in CallLog._fields for call in order_calls_by_seq(tables, (name,))
    ]
