"""DuckDB SQL equivalents of the jobs in `jobs.reports`."""


def build_patient_info_sql(patients_table: str) -> str:
    """Build the patient view query, reading patients from `patients_table`."""
    return f"""
        SELECT patient_id, last_name, first_name, date_of_birth, gender, room_number,
               department_name, visit_date, visit_duration
        FROM {patients_table}
        JOIN rooms USING (room_id)
        LEFT JOIN departments USING (department_id)
        LEFT JOIN visits ON visit_id = patient_id"""


PATIENT_INFO = build_patient_info_sql("patients")

PATIENT_DIAGNOSIS_LINKS = """
SELECT patient_id, patient_id AS diagnoses_id FROM patients
WHERE patient_id IN (SELECT diagnoses_id FROM diagnoses)
"""

PATIENT_MEDICATION_LINKS = """
SELECT patient_id, patient_id AS medication_id FROM patients
WHERE patient_id IN (SELECT medication_id FROM medications)
"""

PATIENT_VISIT_LINKS = """
SELECT patient_id, visit_id, last_name, visit_date, visit_duration
FROM patients JOIN visits ON visit_id = patient_id
"""

PATIENT_VISIT_REPORT = """
SELECT first_name, last_name, visit_date, visit_duration
FROM patients JOIN visits ON visit_id = patient_id
"""

PATIENT_MEDICATION_REPORT = """
SELECT first_name, last_name, medication_name, dosage
FROM patients JOIN medications ON medication_id = patient_id AND dosage = 1
"""

PATIENT_DIAGNOSIS_REPORT = """
SELECT last_name, first_name, diagnosis_result, date_of_diagnosis
FROM patients LEFT JOIN diagnoses ON diagnoses_id = patient_id
"""

ROOM_NURSE_REPORT = """
SELECT room_number, last_name, first_name
FROM rooms LEFT JOIN nurses ON nurse_id = room_id
WHERE room_id IN (SELECT department_id FROM departments)
"""

LINKED_VISIT_REPORT = """
SELECT patient_id, target_id AS visit_id, first_name, last_name, visit_date, visit_duration
FROM patient_links JOIN patients USING (patient_id) LEFT JOIN visits v ON v.visit_id = target_id
WHERE link_kind = 'visit'
"""

LINKED_MEDICATION_REPORT = """
SELECT patient_id, medication_id, first_name, last_name, medication_name, dosage
FROM patient_links JOIN patients USING (patient_id) JOIN medications ON medication_id = target_id
WHERE link_kind = 'medication' AND dosage = 1
"""

LINKED_DIAGNOSIS_REPORT = """
SELECT patient_id, target_id AS diagnoses_id, last_name, first_name, diagnosis_result,
       date_of_diagnosis
FROM patients
LEFT JOIN (FROM patient_links WHERE link_kind = 'diagnosis') USING (patient_id)
LEFT JOIN diagnoses d ON d.diagnoses_id = target_id
"""

ROOM_NURSE_ROSTER = """
SELECT department_id, room_id, nurse_id, room_number, last_name, first_name
FROM departments JOIN rooms USING (department_id) LEFT JOIN nurses USING (department_id)
"""
