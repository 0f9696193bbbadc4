"""Column roles of the student profile tables.

These names describe the input schema the jobs are written for; every operator
also accepts explicit column lists, so other tables can be used.
"""

KEY = "student_id"
TARGET = "career_success_score"
TEXT = "mentor_feedback_text"
COHORT = "application_year"
SPLIT = "split"

# Category columns, in schema order.
CATEGORIES = [
    "department",
    "university_tier",
    "target_role",
    "hobby",
    "preferred_social_media_platform",
    "home_region",
]

# The nine technical scores.
TECHNICAL = [
    "coding_score",
    "problem_solving_score",
    "data_structures_score",
    "sql_score",
    "machine_learning_score",
    "backend_score",
    "frontend_score",
    "cloud_score",
    "devops_score",
]

# The four soft-skill scores.
SOFT = ["communication_score", "teamwork_score", "leadership_score", "presentation_score"]

# The core scores (communication is also a soft score).
CORE = [
    "project_quality_score",
    "technical_interview_score",
    "communication_score",
    "portfolio_score",
]

# Technical scores that matter for each target role (role name -> score columns).
ROLE_SKILLS = {
    "Backend Developer": ["backend_score", "sql_score", "data_structures_score"],
    "Software Developer": ["coding_score", "data_structures_score", "problem_solving_score"],
    "Frontend Developer": ["frontend_score", "coding_score"],
    "Data Scientist": ["machine_learning_score", "sql_score", "problem_solving_score"],
    "Data Analyst": ["sql_score", "problem_solving_score"],
    "Cloud Engineer": ["cloud_score", "devops_score"],
    "AI Engineer": ["machine_learning_score", "coding_score"],
    "DevOps Engineer": ["devops_score", "cloud_score"],
    "Cybersecurity Analyst": ["problem_solving_score", "backend_score"],
    "MLOps Engineer": ["machine_learning_score", "devops_score", "cloud_score"],
    "Product Analyst": ["sql_score", "problem_solving_score"],
}

# Keys of the eight scores a judging model returns for each feedback text.
SCORE_KEYS = [
    "genel_potansiyel",
    "teknik",
    "iletisim",
    "liderlik",
    "proje",
    "ovgu_yogunlugu",
    "elestiri_yogunlugu",
    "ust_duzey_ifade",
]

LOWER_BOUND = 0.0
UPPER_BOUND = 100.0

# Numeric (int and double) columns of the profile tables other than the target,
# in schema order. Jobs read the actual schema; this list documents it.
NUMERIC = [
    "application_year", "graduation_year",
    *TECHNICAL, *SOFT,
    "project_quality_score", "technical_interview_score", "portfolio_score",
    "applications_sent", "interviews_attended", "hackathon_count", "hackathon_awards",
    "internship_count", "github_repo_count", "real_client_project_count", "freelance_project_count",
    "internship_duration_months", "github_avg_stars", "open_source_contribution_count",
    "english_exam_score", "linkedin_profile_score", "hr_interview_score",
    "cgpa", "attendance_rate", "age", "certification_count", "has_scholarship", "weekly_study_hours",
]
