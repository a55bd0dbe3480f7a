"""Builders for synthetic test rows and log lines."""


def make_hit(
    row_id: int,
    day="2024-01-01",
    time="12:00:00",
    cohort_id=1,
    ip="a",
    user=7,
    endpoint="page",
) -> tuple:
    return row_id, day, time, endpoint, user, cohort_id, ip


def cohort(cohort_id: int, name: str) -> tuple:
    return cohort_id, name, *[None] * 7


def page_line(user: int, day: int, endpoint: str = "page", ip: str = "10.0.0.1") -> str:
    return f"2024-01-{day:02d} 12:00:00 {endpoint} {user} 1 {ip}"


def access_line(ip: str, path: str = "/", status: int = 200, day: int = 17) -> str:
    return f'{ip} - - [{day}/Jun/2024:15:00:00 +0000] "GET {path}" {status} 0 "-" "kit"'
